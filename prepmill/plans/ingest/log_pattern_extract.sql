SELECT line_id, unnest(regexp_extract(
    line,
    '(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ) ([A-Z]+) (\d{1,3}(?:\.\d{1,3}){3}) ([A-Z]+) (/[^ ]*) (\d{3}) (\d+(?:\.\d+)?)ms',
    ['time', 'level', 'client', 'verb', 'route', 'status', 'millis']))
FROM upload_lines WHERE folder = 'logs'
