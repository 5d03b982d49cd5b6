-- Players from kept roster lines.
{load_steps}
SELECT * FROM players
