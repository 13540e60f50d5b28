"""Jobs over stored platform tables: one function per report, plus the multi-stage jobs."""
