-- uses: judged_payloads
SELECT receipt_id, is_valid, errors, warnings FROM judged_payloads
