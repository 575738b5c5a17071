-- uses: country_viewer_shares
SELECT * FROM country_viewer_shares ORDER BY percent_viewers DESC, country LIMIT 5
