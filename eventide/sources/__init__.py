"""Sources and sinks: table reading, the tier-merged log, loaders and stores."""
