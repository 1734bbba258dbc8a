-- with: silver_member_claims, bronze_members_load, bronze_providers_load
SELECT claim_id, member_id, provider_id,
       member_id NOT IN (SELECT member_id FROM bronze_members_load WHERE member_id IS NOT NULL) AS missing_member,
       provider_id NOT IN (SELECT provider_id FROM bronze_providers_load WHERE provider_id IS NOT NULL) AS missing_provider
FROM silver_member_claims
WHERE member_id NOT IN (SELECT member_id FROM bronze_members_load WHERE member_id IS NOT NULL)
   OR provider_id NOT IN (SELECT provider_id FROM bronze_providers_load WHERE provider_id IS NOT NULL)
