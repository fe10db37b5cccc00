SELECT op, CAST(count(*) AS BIGINT) AS events FROM pos_changes GROUP BY op ORDER BY op ASC NULLS LAST
