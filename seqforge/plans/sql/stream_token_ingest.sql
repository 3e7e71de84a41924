-- uses: token_explode
SELECT * FROM token_explode
