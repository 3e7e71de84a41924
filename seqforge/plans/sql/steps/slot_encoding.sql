-- The position values of the four context slots, end to end.
-- uses: vector_width
SELECT [
    if(k % d % 2 = 0,
        sin((k // d) / pow(10000, 2 * (k % d) / d)),
        cos((k // d) / pow(10000, 2 * (k % d) / d)))
    FOR k IN range(4 * d)
] AS encoding
FROM vector_width
