WITH p AS (
  SELECT *, TRY_CAST(json_extract_string(scores, '$[0]') AS DOUBLE) AS f0,
         coalesce(TRY_CAST(json_extract_string(scores, '$[0]') AS DOUBLE), 0) AS f
  FROM proposals WHERE space = 'qx-artfund.eth'
),
q AS (
  SELECT *, CAST(timezone('UTC', to_timestamp("start")) AS DATE) AS proposal_date,
         timezone('UTC', date_trunc('month', timezone('UTC', to_timestamp("start")))) AS proposal_month,
         coalesce(votes, 0) AS voter_count, coalesce(scores_total >= 500000, false) AS quorum
  FROM p
)
SELECT proposal_date, title, voter_count, round(scores_total, 2) AS total_voting_power, round(f, 2) AS for_power,
       CASE WHEN scores_total > 0 THEN round(f / scores_total * 100, 2) ELSE 0 END AS approval_pct,
       CASE WHEN quorum THEN 'Yes' ELSE 'No' END AS quorum_met,
       CASE WHEN quorum AND f / scores_total * 100 >= 66.66 THEN 'Passed' ELSE 'Failed' END AS result,
       proposal_month,
       count(*) OVER (PARTITION BY proposal_month) AS monthly_proposal_count,
       round(avg(voter_count) OVER (PARTITION BY proposal_month), 1) AS monthly_avg_voters,
       round(100.0 * avg(CASE WHEN quorum THEN 1 ELSE 0 END) OVER (PARTITION BY proposal_month), 1) AS monthly_quorum_achievement_pct
FROM q ORDER BY proposal_date DESC
