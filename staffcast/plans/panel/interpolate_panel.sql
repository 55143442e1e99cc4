-- uses: filled_panel
SELECT dept, post_pd, feature, gap, value FROM filled_panel WHERE gap IS NOT NULL
