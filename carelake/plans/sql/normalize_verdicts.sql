SELECT answer_id, run_id, expected_verdict, verdict,
       coalesce(verdict IN ('yes', 'no') AND verdict = lower(trim(expected_verdict, E' \t\n\r')), false) AS agrees
FROM (SELECT *, CASE WHEN starts_with(t, 'yes') THEN 'yes' WHEN starts_with(t, 'no') THEN 'no' ELSE 'unexpected: ' || t END AS verdict
      FROM (SELECT *, lower(trim(coalesce(judge_reply, ''), E' \t\n\r')) AS t FROM agent_answers))
