"""What runs on one image inside a task: the PNG decoder and the detectors that come with the library."""
