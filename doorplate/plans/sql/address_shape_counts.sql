WITH shapes AS (
    SELECT 'sale' AS side, propertytype,
           unnest(['any', 'no_unit', 'no_street', 'comma', 'hyphen', 'numbered', 'flat', 'apartment', 'bare_unit'])
               AS shape,
           unnest([true, saon = '', street = '', paon LIKE '%,%', paon LIKE '%-%', regexp_matches(paon, '^\p{Nd}'),
                   saon LIKE '%FLAT %', saon LIKE '%APARTMENT %', regexp_matches(saon, '^\p{Nd}')]) AS holds
    FROM clean_sales
    UNION ALL
    SELECT 'certificate', propertytype, unnest(['any', 'range', 'comma', 'numbered', 'flat_letter']),
           unnest([true, regexp_matches(add, '\p{Nd}-\p{Nd}'), add1 LIKE '%,%', regexp_matches(add2, '^\p{Nd}'),
                   regexp_matches(add1, 'FLAT[\t-\r\x85\pZ][A-Z]$')])
    FROM clean_certificates
)
SELECT side, propertytype, shape, count(*) AS records FROM shapes WHERE holds GROUP BY ALL
