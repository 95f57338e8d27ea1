"""Text templates for detecting common licenses."""

from pyspark.sql import DataFrame, SparkSession

# The grant of each short license, or the standard header of a long one, keyed by SPDX identifier.
LICENSE_TEXTS = {
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
    "BSD-2-Clause": """
        Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: 1. Redistributions of source
        code must retain the above copyright notice, this list of conditions and the following
        disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.""",
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# The clause that BSD-3-Clause adds to BSD-2-Clause.
BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""

# The standard GNU license header, and the name and version to substitute for each license.
GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    {} as published by the Free Software Foundation, either version {} of the License, or (at your
    option) any later version."""
GNU_LICENSES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
}

# The prefixes and license names that are combined into one-line notices.
NOTICE_PREFIXES = ("Licensed under", "Released under", "This work is licensed under")
NOTICE_NAMES = {
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-NC-ND-4.0": "CC BY-NC-ND 4.0",
    "CC-BY-NC-SA-4.0": "CC BY-NC-SA 4.0",
    "CC-BY-ND-4.0": "CC BY-ND 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC0-1.0": "CC0 1.0",
    "ISC": "the ISC License",
    "MIT": "the MIT License",
    "MPL-2.0": "the Mozilla Public License 2.0",
    **{
        spdx_id: f"the {name}, version {version}"
        for spdx_id, (name, version) in GNU_LICENSES.items()
    },
}


def build_standard_templates(spark: SparkSession) -> DataFrame:
    """Build templates for ``scan_licenses``. Notices and GNU headers require the full license name."""
    rows = [(spdx_id, text, "") for spdx_id, text in LICENSE_TEXTS.items()]
    rows.append(
        ("BSD-3-Clause", LICENSE_TEXTS["BSD-2-Clause"] + BSD_THIRD_CLAUSE, "endorse")
    )
    rows.append(("All-Rights-Reserved", "All rights reserved", ""))
    rows += [
        (spdx_id, GNU_HEADER.format(*fields), " ".join(fields))
        for spdx_id, fields in GNU_LICENSES.items()
    ]
    rows += [
        (spdx_id, f"{prefix} {name}", name.removeprefix("the "))
        for spdx_id, name in NOTICE_NAMES.items()
        for prefix in NOTICE_PREFIXES
    ]
    return spark.createDataFrame(rows, "license string, text string, required string")
