-- uses: latest_events
SELECT visitor_id, country, ip_address FROM latest_events
