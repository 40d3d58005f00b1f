SELECT DISTINCT ON (event_id) event_id, imsi, ts, message, tmsi, lac, cell FROM signalling
