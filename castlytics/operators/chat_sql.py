"""DuckDB statement stating what the chat report returns, over the raw tables."""

from __future__ import annotations

from castlytics.functions.duckdb_sql import MESSAGES

CHAT_PHRASES_SQL = f"""
WITH w AS (SELECT message_id, stream_id, CAST(sent_at AS DATE) AS day,
                  list_filter(regexp_split_to_array(lower(message_text), '[ \\t\\r\\n]+'), lambda x: x <> '') AS words
           FROM {MESSAGES}),
p AS (SELECT DISTINCT message_id, stream_id, day, words[i] || ' ' || words[i + 1] AS phrase
      FROM (SELECT *, unnest(range(1, len(words))) AS i FROM w))
SELECT stream_id, day, phrase, count(*) AS messages FROM p GROUP BY stream_id, day, phrase
QUALIFY row_number() OVER (PARTITION BY stream_id, day ORDER BY count(*) DESC, phrase) <= 10
"""
