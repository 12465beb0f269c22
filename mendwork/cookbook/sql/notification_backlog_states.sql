SELECT nota, pend, quit, canc FROM ${classified_notifications}
