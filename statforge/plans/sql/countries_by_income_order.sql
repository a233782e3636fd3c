SELECT row_number() OVER (ORDER BY CASE WHEN IncomeClass BETWEEN 0 AND 3 THEN IncomeClass ELSE 4 END,
                                   Stunting IS NULL, Stunting, Country) AS position,
       Country, IncomeClass,
       CASE IncomeClass WHEN 0 THEN 'Low Income' WHEN 1 THEN 'Lower Middle Income'
            WHEN 2 THEN 'Upper Middle Income' WHEN 3 THEN 'High Income' END AS income_label,
       CAST(Stunting AS DOUBLE) AS Stunting
FROM country_averages
