-- Venues of the deduplicated match lines.
{load_steps}
SELECT * FROM venue_rows
