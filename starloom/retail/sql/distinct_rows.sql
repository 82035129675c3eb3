FROM {_places}
