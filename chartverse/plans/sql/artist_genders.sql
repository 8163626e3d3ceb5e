-- At most one gender per artist.
-- uses: gender_candidates
SELECT artist_strip, if(len(genders) = 1, genders[1], NULL) AS gender,
       CASE WHEN len(genders) = 0 THEN 'untagged'
            WHEN len(genders) > 1 THEN 'conflict'
            WHEN corrected THEN 'override'
            ELSE 'sheet' END AS status
FROM gender_candidates
