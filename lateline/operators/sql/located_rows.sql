-- The dated rows with a real stop and stop sequence.
FROM ({{operators/dated_rows}}) WHERE stop_id <> '' AND stop_sequence > 0
