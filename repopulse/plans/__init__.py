"""Models, dashboard cards and analyses, as DataFrame-to-DataFrame functions."""
