-- Every slot in the frame of a usable target.
SELECT *, ((3 - minutes_back) * width + pos)::INT AS slot
FROM (SELECT *, unnest([3, 2, 1]) AS minutes_back FROM listed)
