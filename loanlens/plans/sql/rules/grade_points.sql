CASE
    WHEN $1 IN ('F', 'G') THEN 0
    WHEN $1 BETWEEN 'A' AND 'E' AND length($2) = 2 AND left($2, 1) = $1 AND right($2, 1) BETWEEN '1' AND '5'
        THEN list_value($3, $4, $5, $6, $7)[ascii($1) - 64] * (1.05 - 0.05 * CAST(right($2, 1) AS INTEGER))
END
