SELECT DISTINCT seq_id, pos, token, emitted_at FROM sequence_tokens WHERE token IS NOT NULL
