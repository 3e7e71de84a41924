SELECT pos, [
    if(i % 2 = 0, sin(pos / pow(10000, 2 * i / 32)), cos(pos / pow(10000, 2 * i / 32)))
    FOR i IN range(32)
] AS encoding
FROM (SELECT DISTINCT pos FROM sequence_tokens)
