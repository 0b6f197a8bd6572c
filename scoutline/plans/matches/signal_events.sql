-- uses: named_events
SELECT * FROM named_events WHERE event_name IS NULL OR event_name NOT IN ('snapshot', 'observerTarget')
