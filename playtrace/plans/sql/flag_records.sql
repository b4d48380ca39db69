SELECT line_id, slot,
    role_err IS NULL AND ts_err IS NULL AND code_err IS NULL AND payload_err IS NULL AS is_valid,
    ts_err IS NOT NULL AS bad_ts, code_err IS NOT NULL AS bad_code, payload_err IS NOT NULL AS bad_payload,
    role_err IS NOT NULL AS bad_actor, coalesce(role_err = 106, false) AS actor_dependent,
    coalesce(role_err = 113, false) AS actor_unexpected
FROM records
