-- uses: latest_events
SELECT visitor_id, country, ip_address, event_timestamp AS last_seen FROM latest_events
