-- Accepted event tokens of kept roster lines.
{load_steps}
SELECT line_no, token_pos, source_match_id, player_name, team, event_type, minute FROM accepted
