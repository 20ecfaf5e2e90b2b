-- uses: stream_route_events
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS event_count,
       count(*) FILTER (route = 'downstream') AS succeeded, count(*) FILTER (route = 'alert') AS failed,
       count(*) FILTER (route = 'none') AS unrouted
FROM (SELECT route, to_timestamp((floor(epoch(published_at) / 900) - unnest([0, 1, 2, 3])) * 900) AS window_start
      FROM stream_route_events)
GROUP BY window_start
