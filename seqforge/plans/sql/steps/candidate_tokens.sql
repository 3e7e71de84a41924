-- uses: known_tokens
SELECT * FROM known_tokens WHERE list_bool_or([x <> 0 FOR x IN embedding])
