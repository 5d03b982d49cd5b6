-- Deduplicated match lines resolved and cleaned.
{load_steps}
SELECT * FROM loaded_matches
