"""Jobs: the layered workflow (raw -> processed -> gold -> report), the
request log answering job, incremental gold maintenance, and one entry
function per dataset job taking (spark, base_dir)."""
