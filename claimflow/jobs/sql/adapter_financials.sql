SELECT CLAIMID AS claim_id,
       CAST(coalesce(sum(CASE WHEN TYPE = 'CHARGE' THEN CASE WHEN regexp_full_match(AMOUNT, '-?\d+(\.\d+)?') THEN CAST(AMOUNT AS DECIMAL(30,6)) ELSE 0 END END), 0) AS DOUBLE) AS charged,
       CAST(coalesce(sum(CASE WHEN TYPE = 'PAYMENT' THEN CASE WHEN regexp_full_match(PAYMENTS, '-?\d+(\.\d+)?') THEN CAST(PAYMENTS AS DECIMAL(30,6)) ELSE 0 END END), 0) AS DOUBLE) AS paid,
       arg_min(PROCEDURECODE, (CHARGEID, ID)) FILTER (WHERE TYPE = 'CHARGE' AND PROCEDURECODE IS NOT NULL) AS procedure_code
FROM ehr_claim_transactions WHERE CLAIMID IS NOT NULL GROUP BY CLAIMID
