"""Tables updated incrementally by Structured Streaming as sales, web hits and files arrive."""
