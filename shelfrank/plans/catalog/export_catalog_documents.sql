SELECT * REPLACE (list_sort(map_entries(details)) AS details) FROM meta
