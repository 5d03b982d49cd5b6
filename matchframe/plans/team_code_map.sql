-- Each team code with the first team it resolves to.
{load_steps}
SELECT * FROM code_map
