-- The column route_id in its canonical spelling.
upper(trim(regexp_replace(route_id, '[ \t\n\v\f\r]+', ' ', 'g'), ' '))
