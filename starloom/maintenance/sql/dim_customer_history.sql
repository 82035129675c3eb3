FROM {_segment_versions}
