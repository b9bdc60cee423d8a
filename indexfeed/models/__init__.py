"""Models trained on the holdings history. Only their few parameters are collected to the driver."""
