"""DuckDB statement stating what the erasure reports for each deleted user, over the raw tables."""

from __future__ import annotations

ERASE_DELETED_USERS_SQL = """
SELECT user_id,
       (SELECT count(DISTINCT message_id) FROM chat_messages c WHERE c.user_id = u.user_id) AS messages_erased,
       (SELECT count(*) FROM streams JOIN streamers s USING (streamer_id) WHERE s.user_id = u.user_id) AS streams_erased
FROM (SELECT DISTINCT user_id FROM users WHERE lower(trim(account_status)) = 'deleted') u
"""
