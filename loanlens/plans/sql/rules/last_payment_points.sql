CASE
    WHEN $1 IS NULL OR $2 IS NULL THEN 0
    WHEN 2 * $1 > 3 * $2 THEN $3
    WHEN $1 > $2 THEN $4
    WHEN $1 = $2 THEN $5
    ELSE $6
END
