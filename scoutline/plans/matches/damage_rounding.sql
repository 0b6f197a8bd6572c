-- uses: parsed_hits
SELECT exact_damage, damage, count(*) AS hits FROM parsed_hits GROUP BY ALL
