"""Sources and sinks: stored files as lines, blobs, text output, audit taps, replay."""
