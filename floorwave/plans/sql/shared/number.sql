CASE WHEN regexp_full_match($trimmed({}), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST($trimmed({}) AS DOUBLE))
     THEN TRY_CAST($trimmed({}) AS DOUBLE) END
