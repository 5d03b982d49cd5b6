-- Distinct canonical team names with confederation.
{load_steps}
SELECT name, confederation FROM teams
