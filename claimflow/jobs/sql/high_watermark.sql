-- with: silver_member_claims
SELECT max(last_touched_at) AS watermark FROM silver_member_claims
