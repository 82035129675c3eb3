FROM {_file_checks}
