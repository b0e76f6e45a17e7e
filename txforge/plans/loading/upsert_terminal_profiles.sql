SELECT terminal_id, x_terminal_id, y_terminal_id, last_update_id FROM current_terminals
