SELECT * FROM {stream_archive}
