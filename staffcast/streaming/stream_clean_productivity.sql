-- uses: clean_productivity
SELECT *
FROM clean_productivity
WHERE dept IS NOT NULL AND regexp_full_match(post_pd::TEXT, '\d{4}(0[1-9]|1[0-2])')
