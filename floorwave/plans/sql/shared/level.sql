CASE WHEN {} >= 90 THEN 'Excellent' WHEN {} >= 75 THEN 'Good' WHEN {} >= 60 THEN 'Fair'
     WHEN {} >= 40 THEN 'Weak' ELSE 'Poor' END
