"""Reading and writing the star: declared schemas, generators and sinks."""
