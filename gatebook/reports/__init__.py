"""SQL definitions of the twelve standard reports, and the views available to SQL reports."""
