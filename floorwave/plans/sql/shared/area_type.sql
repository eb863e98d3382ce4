CASE WHEN {} IS NULL THEN 'Unheard' WHEN {} < 40 THEN 'Blind Spot' WHEN {} < 60 THEN 'Weak Coverage' ELSE 'Normal' END
