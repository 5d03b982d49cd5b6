-- Appearances and goals per player, team and year.
{load_steps}
SELECT * FROM stats
