-- uses: consent_body
SELECT * EXCLUDE (beside_period)
FROM consent_body
WHERE NOT starts_with(period, '(')
    AND (NUMBER(period) IS NOT NULL OR contains(period, 'Month') OR contains(period, 'ended'))
