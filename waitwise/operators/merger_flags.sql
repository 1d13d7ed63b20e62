SELECT c.provider_code, s.predecessor_code IS NOT NULL AS is_pre_merger_code,
       s.successor_code AS successor_org_code, s.change_type
FROM (SELECT DISTINCT provider_code FROM raw_rows WHERE provider_code IS NOT NULL) c
LEFT JOIN succession_pick s ON c.provider_code = s.predecessor_code
