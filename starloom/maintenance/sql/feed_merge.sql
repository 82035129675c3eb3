FROM {_current_lines}
