SELECT nota, contingenciamento FROM ${classified_notifications}
