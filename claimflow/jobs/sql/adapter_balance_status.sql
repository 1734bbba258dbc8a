SELECT Id AS claim_id,
       CASE WHEN upper(STATUS1) = 'OPEN' THEN 'PENDING'
            WHEN coalesce(OUTSTANDINGP, 0) + coalesce(OUTSTANDING1, 0) > 0.01 THEN 'DENIED'
            ELSE 'PAID' END AS status
FROM ehr_claims
