SELECT * FROM dim_size_range
