-- uses: ranked_candidates
SELECT * EXCLUDE (candidates) FROM ranked_candidates WHERE candidates >= 5 AND team_rank <= 5
