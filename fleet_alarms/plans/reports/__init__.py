"""Jobs that build fleet summary reports."""
