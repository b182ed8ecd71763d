SELECT DISTINCT run_id, batch_pos, id, state, closed_at,
       CASE WHEN state NOT IN ('open', 'closed') THEN 'bad_state' ELSE 'state_mismatch' END AS reason
FROM issue_fetches
WHERE state NOT IN ('open', 'closed') OR (state = 'closed' AND closed_at IS NULL) OR (state = 'open' AND closed_at IS NOT NULL)
