"""Sources and sinks: feed definitions, raw tables, feed-line parsing, the warehouse catalog."""
